-- Reads double-quoted attributes with named entities and escaped line feeds, as dumps write them.
WITH posts AS (
    SELECT line_id, map(
        regexp_extract_all(line, '(\w+)="([^"]*)"', 1),
        [text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
             .replace('&apos;', '''').replace('&#xA;', chr(10)).replace('&amp;', '&')
         FOR text IN regexp_extract_all(line, '(\w+)="([^"]*)"', 2)]) AS a
    FROM post_lines
    WHERE line SIMILAR TO '\s*<row(\s+\w+="[^"<]*")*\s*/>\s*'
), valid AS MATERIALIZED (
    SELECT * FROM posts
    WHERE NOT list_contains([
        CASE WHEN name IN ('Id', 'OwnerUserId', 'LastEditorUserId')
                 THEN a[name] SIMILAR TO '-?\d{1,18}'
             WHEN name IN ('PostTypeId', 'Score', 'ViewCount', 'AnswerCount', 'CommentCount',
                           'FavoriteCount')
                 THEN a[name] SIMILAR TO '-?\d{1,9}'
             WHEN name IN ('CreationDate', 'LastEditDate', 'LastActivityDate', 'CommunityOwnedDate')
                 THEN a[name] SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?'
                      AND try_strptime(a[name][:19], '%Y-%m-%dT%H:%M:%S') IS NOT NULL
             ELSE true END
        FOR name IN map_keys(a)], false)
)
SELECT a['Id']::BIGINT AS id,
       a['PostTypeId']::INT AS post_type_id,
       a['CreationDate']::TIMESTAMP AS creation_date,
       a['LastActivityDate']::TIMESTAMP AS last_activity_date,
       a['Score']::INT AS score,
       a['ViewCount']::INT AS view_count,
       a['OwnerUserId']::BIGINT AS owner_user_id,
       a['Title'] AS title,
       a['Tags'] AS tags,
       a['Body'] AS body
FROM valid
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_activity_date DESC NULLS LAST, line_id DESC) = 1
