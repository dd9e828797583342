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
    SELECT try_cast(regexp_extract(a['Id'], '^-?\d{1,18}$') AS BIGINT) AS post_id,
           try_cast(a['CreationDate'][:4] AS INT) AS post_year,
           generate_subscripts(names, 1)::INT AS tag_no, unnest(names) AS tag
    FROM (SELECT a, regexp_extract_all(a['Tags'], '<([^>]+)>', 1) AS names FROM posts)
    WHERE regexp_matches(a['CreationDate'], '^\d{4}')
), languages AS (
    SELECT DISTINCT lower(split_part(line, ',', 1)) AS language
    FROM language_lines
    WHERE line <> 'name,link' AND len(string_split(rtrim(line, ','), ',')) = 2
), counts AS (
    SELECT post_year, language, count(*) AS uses
    FROM tags JOIN languages ON tag = language
    WHERE post_year BETWEEN 2010 AND 2021
    GROUP BY ALL
)
SELECT language, post_year::INT AS post_year, coalesce(uses, 0) AS tag_count,
       tag_count / sum(uses) OVER (PARTITION BY post_year) AS tag_share,
       tag_count - lag(tag_count) OVER (PARTITION BY language ORDER BY post_year) AS count_change
FROM (SELECT DISTINCT language, unnest(range(2010, 2022)) AS post_year FROM counts)
LEFT JOIN counts USING (language, post_year)
