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
SELECT coalesce(a['Id']::BIGINT, 0) AS id,
       coalesce(a['PostTypeId']::INT, 0) AS post_type_id,
       coalesce(a['CreationDate']::TIMESTAMP, TIMESTAMP '2024-01-01') AS creation_date,
       coalesce(a['Score']::INT, 0) AS score,
       coalesce(a['ViewCount']::INT, 0) AS view_count,
       coalesce(a['Body'], 'null') AS body,
       coalesce(a['OwnerUserId']::BIGINT, 0) AS owner_user_id,
       coalesce(a['LastEditorUserId']::BIGINT, 0) AS last_editor_user_id,
       coalesce(a['LastEditorDisplayName'], 'null') AS last_editor_display_name,
       coalesce(a['LastEditDate']::TIMESTAMP, TIMESTAMP '2024-01-01') AS last_edit_date,
       coalesce(a['LastActivityDate']::TIMESTAMP, TIMESTAMP '2024-01-01') AS last_activity_date,
       coalesce(a['Title'], 'null') AS title,
       coalesce(a['Tags'], 'null') AS tags,
       coalesce(a['AnswerCount']::INT, 0) AS answer_count,
       coalesce(a['CommentCount']::INT, 0) AS comment_count,
       coalesce(a['FavoriteCount']::INT, 0) AS favorite_count,
       coalesce(a['CommunityOwnedDate']::TIMESTAMP, TIMESTAMP '2024-01-01') AS community_owned_date
FROM valid
