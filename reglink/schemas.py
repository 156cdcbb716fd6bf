"""Declared schemas for every input and published table (never inferred)."""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
L = T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENTITY_TEXT_COLUMNS = [
    "abn",
    "entity_name",
    "entity_type",
    "entity_status",
    "entity_address",
    "entity_postcode",
    "entity_state",
    "entity_start_date",
]
PAGE_TEXT_COLUMNS = ["url", "company_name", "industry"]

RAW_ENTITIES = _struct(*[(c, S) for c in ENTITY_TEXT_COLUMNS], ("ingested_at", TS))
RAW_PAGES = _struct(*[(c, S) for c in PAGE_TEXT_COLUMNS], ("ingested_at", TS))

CRAWL_CATALOG = _struct(("line_no", L), ("line", S))
KNOWN_ENTITY_TYPES = _struct(("type_label", S))
WAT_PATHS = _struct(("manifest_path", S), ("line_no", L), ("line", S))
WAT_RECORDS = _struct(("wat_path", S), ("record_no", L), ("record", S))
REGISTER_FILES = _struct(("archive", S), ("member", S), ("modified_at", TS), ("body", S))

TABLE_SCHEMAS = {
    "register_entities": RAW_ENTITIES,
    "crawl_companies": RAW_PAGES,
    "crawl_catalog": CRAWL_CATALOG,
    "known_entity_types": KNOWN_ENTITY_TYPES,
    "wat_paths": WAT_PATHS,
    "wat_records": WAT_RECORDS,
    "register_files": REGISTER_FILES,
}

EXTRACTED_ENTITIES = _struct(
    ("archive", S), ("member", S), ("record_ordinal", L), *[(c, S) for c in ENTITY_TEXT_COLUMNS]
)
EXTRACTED_PAGES = _struct(
    ("wat_path", S), ("record_no", L), ("url", S), ("company_name", S), ("industry", S),
    ("ingested_at", TS),
)
