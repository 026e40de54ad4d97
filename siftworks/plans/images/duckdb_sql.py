"""DuckDB reference queries that compute the image jobs' expected output from the input tables."""

from siftworks.functions.duckdb_sql import SPACE

_IMAGES = (
    r"FROM image_files WHERE regexp_matches(lower(file_name), '\.(jpg|jpeg|png)$')"
)

CONFIDENT_BOXES = f"""
WITH pictures AS ({_IMAGES}), lists AS (
    SELECT image_id, 'weapon' AS detector, weapon_boxes AS boxes FROM pictures
    UNION ALL SELECT image_id, 'symbol', symbol_boxes FROM pictures
    UNION ALL SELECT image_id, 'person', person_boxes FROM pictures
), found AS (
    SELECT image_id, detector, (generate_subscripts(boxes, 1) - 1)::INT AS box_idx, unnest(boxes) AS box FROM lists
)
SELECT image_id, detector, box_idx, box.label, box.confidence,
    CASE
        WHEN box.label IN ('Terrorist_symbol', 'NoTerrorist_symbol') THEN 0.25
        WHEN box.label IN ('Terrorist', 'NoTerrorist', 'bazooka', 'knife', 'pistol') THEN 0.4
        WHEN box.label IN ('gun', 'grenade') THEN 0.45
        ELSE 0.5
    END::DOUBLE AS threshold,
    box.coordinates
FROM found WHERE box.confidence >= threshold AND NOT isnan(box.confidence)
"""

IMAGE_CONTEXTS = f"""
WITH scored AS (
    SELECT image_id, file_name, coalesce(list(label) FILTER (label IS NOT NULL), []) AS labels,
        1.5 * coalesce(sum(confidence) FILTER (label IN ('Gun', 'Bazooka')), 0) AS heavy_score,
        1.5 * coalesce(sum(confidence) FILTER (label IN ('Pistol', 'Grenade', 'Knife')), 0) AS light_score,
        CASE
            WHEN heavy_score = light_score OR abs(heavy_score - light_score) <= 1e-9 THEN 'Ambiguo'
            WHEN heavy_score > light_score THEN 'Terroristico'
            ELSE 'No Terroristico'
        END AS verdict
    FROM ({_IMAGES}) LEFT JOIN ({CONFIDENT_BOXES}) USING (image_id) GROUP BY image_id, file_name
)
SELECT image_id, file_name, heavy_score, light_score,
    CASE
        WHEN 'Terrorist_symbol' IN labels AND 'NoTerrorist_symbol' IN labels THEN verdict
        WHEN 'Terrorist_symbol' IN labels THEN 'Terroristico'
        WHEN 'NoTerrorist_symbol' IN labels THEN 'No Terroristico'
        WHEN 'Terrorist' IN labels THEN if(verdict = 'Terroristico', verdict, 'No Terroristico')
        WHEN 'NoTerrorist' IN labels THEN if(verdict = 'No Terroristico', verdict, 'Ambiguo')
        ELSE verdict
    END AS context
FROM scored
"""

POLYGONS = rf"""
WITH lines AS (
    SELECT image_id, width, height, generate_subscripts(listed, 1)::INT AS line_no,
        regexp_extract_all(unnest(listed), '[^{SPACE}]+') AS fields
    FROM (SELECT *, string_split(annotation, chr(10)) AS listed FROM image_files)
    WHERE width IS NOT NULL AND height IS NOT NULL
), parsed AS (
    SELECT *, [
        f::DOUBLE FOR f IN fields[2:]
        IF regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND try_cast(f AS DOUBLE) BETWEEN 0 AND 1
    ] AS shares
    FROM lines WHERE regexp_full_match(fields[1], '[0-9]{{1,9}}')
)
SELECT image_id, line_no, fields[1]::INT AS class_id,
    [trunc(x * width)::INT FOR x IN shares[1:-1:2]] AS xs, [trunc(y * height)::INT FOR y IN shares[2:-1:2]] AS ys
FROM parsed WHERE len(shares) = len(fields) - 1 AND len(shares) > 0 AND len(shares) % 2 = 0
"""
