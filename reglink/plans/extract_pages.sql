-- Page rows of metadata records whose target URL contains the token.
SELECT * FROM wat_pages WHERE contains(url, '.au')
