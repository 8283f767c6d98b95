"""DuckDB statements of what the person jobs compute, used to test them (default parameters)."""

# Readable JSON person lines with their parsed age.
PEOPLE = """
WITH people AS (
    SELECT
        line ->> '$.name' AS name,
        CASE
            WHEN json_type(line -> '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(line ->> '$.age' AS BIGINT)
            WHEN json_type(line -> '$.age') = 'VARCHAR' AND regexp_full_match(line ->> '$.age', '[+-]?[0-9]+')
                THEN TRY_CAST(line ->> '$.age' AS BIGINT)
        END AS age,
        CASE WHEN json_type(line -> '$.address') = 'OBJECT'
            THEN struct_pack(city := line ->> '$.address.city', state := line ->> '$.address.state') END AS address
    FROM people_json
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
"""

PARSED_PEOPLE = PEOPLE + "SELECT name, age, address FROM people"
AGE_PLUS_ONE = PEOPLE + "SELECT name, age + 1 AS age_plus_one FROM people"
OLDER_THAN_21 = PEOPLE + "SELECT name, age FROM people WHERE age > 21"
COUNT_BY_AGE = PEOPLE + "SELECT age, CAST(count(*) AS BIGINT) AS count FROM people GROUP BY age"
TEENAGER_LABELS = PEOPLE + "SELECT 'Name: ' || coalesce(name, 'null') AS value FROM people WHERE age BETWEEN 13 AND 19"
PEOPLE_PARQUET = PEOPLE + "SELECT name, age FROM people"

# Comma-separated person lines, split and trimmed, with the first failing check.
PERSON_LINES = """
WITH split AS (
    SELECT file_name, line_no, line,
        CASE WHEN regexp_replace(line, ',+$', '') = '' AND line <> '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
    FROM person_lines
),
fields AS (
    SELECT file_name, line_no, line, len(parts) AS n,
        trim(parts[1], chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9)
            || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19)
            || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29)
            || chr(30) || chr(31) || chr(32)) AS f1,
        trim(parts[2], chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9)
            || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19)
            || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29)
            || chr(30) || chr(31) || chr(32)) AS f2,
        trim(parts[3], chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9)
            || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19)
            || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29)
            || chr(30) || chr(31) || chr(32)) AS f3
    FROM split
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS id,
        CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS age
    FROM fields
),
checked AS (
    SELECT *,
        CASE WHEN n < 3 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id' WHEN age IS NULL THEN 'bad_age' END AS reason
    FROM typed
)
"""

PERSON_RECORDS = PERSON_LINES + "SELECT file_name, line_no, id, f2 AS name, age FROM checked WHERE reason IS NULL"
BAD_PERSON_LINES = PERSON_LINES + "SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
PEOPLE_AGED_25_TO_35 = PERSON_LINES + "SELECT f2 AS name FROM checked WHERE reason IS NULL AND age BETWEEN 25 AND 35"
PERSON_FIELDS_AS_TEXT = PERSON_LINES + "SELECT f1 AS id, f2 AS name, f3 AS age FROM checked WHERE n >= 3"
PEOPLE_VIEW = PERSON_LINES + "SELECT id, f2 AS name, age FROM checked WHERE reason IS NULL"

PERSON_NAMES = PERSON_LINES + "SELECT f2 AS name FROM checked WHERE reason IS NULL"
# Names stored in a CHAR(40) column come back right-padded with spaces.
PEOPLE_WITH_CHAR_NAMES = PERSON_LINES + "SELECT id, rpad(f2, 40, ' ') AS name, age FROM checked WHERE reason IS NULL"

# DuckDB lists a member's own type; the table nests objects one level deep.
FIELDS_OF_PEOPLE = """
WITH good AS (SELECT line FROM people_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
outer_members AS (SELECT line, unnest(json_keys(line)) AS name FROM good),
members AS (
    SELECT '/' || name AS path, line -> ('$."' || name || '"') AS value FROM outer_members
    UNION ALL
    SELECT '/' || name || '/' || inner_name, value -> ('$."' || inner_name || '"')
    FROM (SELECT name, value, unnest(json_keys(value)) AS inner_name
          FROM (SELECT name, line -> ('$."' || name || '"') AS value FROM outer_members) WHERE json_type(value) = 'OBJECT')
)
SELECT path, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type, CAST(count(*) AS BIGINT) AS lines
FROM members GROUP BY ALL
"""
