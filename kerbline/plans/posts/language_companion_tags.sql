-- Reads double-quoted attributes with named entities and escaped line feeds, as dumps write them.
WITH posts AS (
    SELECT line_id, map(
        regexp_extract_all(line, '(\w+)="([^"]*)"', 1),
        [text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
             .replace('&apos;', '''').replace('&#xA;', chr(10)).replace('&amp;', '&')
         FOR text IN regexp_extract_all(line, '(\w+)="([^"]*)"', 2)]) AS a
    FROM post_lines
    WHERE line SIMILAR TO '\s*<row(\s+\w+="[^"<]*")*\s*/>\s*'
), tags AS (
    SELECT DISTINCT line_id, unnest(regexp_extract_all(a['Tags'], '<([^>]+)>', 1)) AS tag FROM posts
), languages AS (
    SELECT DISTINCT lower(split_part(line, ',', 1)) AS language
    FROM language_lines
    WHERE line <> 'name,link' AND len(string_split(rtrim(line, ','), ',')) = 2
), uses AS (
    SELECT tag, count(*) AS posts FROM tags GROUP BY tag
), pairs AS (
    SELECT language, other.tag, count(*) AS pair_count
    FROM tags AS own JOIN languages ON own.tag = language
    JOIN tags AS other ON other.line_id = own.line_id AND other.tag <> own.tag
    GROUP BY ALL
)
SELECT language, pairs.tag,
       row_number() OVER (PARTITION BY language ORDER BY pair_count DESC, pairs.tag)::INT AS place,
       pair_count, own.posts AS language_posts, other.posts AS tag_posts,
       pair_count * (SELECT count(DISTINCT line_id) FROM tags) / (own.posts * other.posts) AS lift
FROM pairs JOIN uses AS own ON own.tag = language JOIN uses AS other ON other.tag = pairs.tag
QUALIFY place <= 10
