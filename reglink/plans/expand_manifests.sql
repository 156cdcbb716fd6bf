-- Archive URLs of the 2025 crawls: the public base URL followed by each manifest line.
SELECT crawl_id, ordinal, 'https://data.commoncrawl.org/' || line AS wat_url FROM manifest_lines
