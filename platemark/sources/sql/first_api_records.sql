-- uses: scan_api_pages
SELECT * FROM scan_api_pages WHERE record_no <= 100
