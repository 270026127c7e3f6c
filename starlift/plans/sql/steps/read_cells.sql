-- Reads the raw_text of raw_cells in every way that a cell can be read.
cleaned_cells AS (
    SELECT *, nullif(nullif(nullif(
        translate(
            regexp_replace(raw_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
            chr(9) || chr(10) || chr(13), '   '),
        ''), 'nan'), 'None') AS clean_text
    FROM raw_cells
),
matched_cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(clean_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(clean_text AS DOUBLE)) THEN clean_text END AS digits,
        CASE WHEN regexp_full_match(clean_text,
            '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4})'
            || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
            THEN string_split(replace(clean_text, 'T', ' '), ' ') END AS day_and_time
    FROM cleaned_cells
),
cells AS MATERIALIZED (
    SELECT *,
        lower(strip_accents(clean_text)) AS folded,
        digits::DOUBLE AS number,
        CASE WHEN try_cast(digits AS DECIMAL(38, 19)) % 1 = 0
            THEN try_cast(try_cast(digits AS DECIMAL(38, 19)) AS BIGINT) END AS whole,
        try_cast(digits AS DECIMAL(20, 2)) AS money,
        try_strptime(replace(day_and_time[1], '/', '-'), ['%d-%m-%Y', '%Y-%m-%d'])::DATE
            + coalesce(day_and_time[2], '00:00')::TIME AS moment
    FROM matched_cells
)
