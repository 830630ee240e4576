-- Covers the markup of plain folder listings: numeric and the five basic named entities, and path links.
WITH page_rows AS (
    SELECT page_id, url, regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS table_rows FROM listing_pages
), row_cells AS (
    SELECT page_id, url, generate_subscripts(table_rows, 1) AS n,
           regexp_extract_all(unnest(table_rows), '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells
    FROM page_rows
), entries AS (
    SELECT page_id, url, (row_number() OVER (PARTITION BY page_id ORDER BY n) - 1)::INTEGER AS entry_no,
           regexp_extract_all(regexp_extract(cells[1], '(?i)<img\b[^>]*>'), '(?i)\balt="([^"]*)"', 1)[1] AS alt,
           list_transform(cells, lambda cell: regexp_replace(coalesce(array_to_string(list_transform(
               regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+'),
               lambda piece: CASE
                   WHEN regexp_full_match(piece, '&#(\d+|x[0-9a-fA-F]+);') THEN chr(('0' || piece[3:-2])::INTEGER)
                   ELSE coalesce(
                       MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160)}[piece], piece)
               END
           ), ''), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS texts
    FROM row_cells
    WHERE n > 3 AND len(cells) = 5
), merged AS (
    SELECT *, CASE WHEN texts[2] = '' THEN url
                   WHEN regexp_matches(texts[2], '^[A-Za-z][A-Za-z0-9+.-]*:') THEN texts[2]
                   WHEN texts[2] LIKE '//%' THEN regexp_extract(url, '^[^:]*:') || texts[2]
                   WHEN texts[2] LIKE '/%' THEN regexp_extract(url, '^[^/]*//[^/]*') || texts[2]
                   ELSE regexp_extract(url, '.*/') || texts[2]
              END AS target
    FROM entries
)
SELECT page_id, entry_no, trim(alt, '[]') AS entry_type, texts[2] AS filename,
       list_reduce(
           string_split(regexp_replace(target, '(/\.\.?)$', '\1/'), '/'),
           lambda kept, segment: CASE segment
               WHEN '.' THEN kept
               WHEN '..' THEN regexp_replace(kept, '^([^/]*//.*)/[^/]*$', '\1')
               ELSE kept || '/' || segment
           END
       ) AS file_url,
       texts[3] AS last_modified, texts[4] AS size, texts[4] = '-' AS is_folder
FROM merged
