-- What the archives must give back, taken straight from the pages.
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hexadecimal,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + (('0x' || substr(hexadecimal, i // 8 * 10 + 1, 10))::bigint >> (35 - i % 8 * 5)) % 32,
           1
       )), '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
