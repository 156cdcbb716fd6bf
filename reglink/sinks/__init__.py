"""Writers for raw, quarantine and published tables on shared storage."""
