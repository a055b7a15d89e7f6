WITH bytes AS (
    SELECT
        feature_id, layer_name, hex(geom_wkb) AS wkb,
        coalesce(nullif(upper($trim(crs)), ''), 'EPSG:4326') AS system,
        regexp_full_match(wkb, '(0101000000|0000000001).{32}') AS is_point,
        if(is_point, [wkb[11:26], wkb[27:42]], []) AS words
    FROM place_layers
), points AS (
    SELECT
        *,
        [
            unhex(if(
                wkb LIKE '00%', w, array_to_string(list_reverse(regexp_extract_all(w, '..')), '')
            ))::BIT::DOUBLE
            FOR w IN words
        ] AS axes
    FROM bytes
)
SELECT
    feature_id, layer_name, system, axes[1] AS x, axes[2] AS y,
    CASE
        WHEN wkb IS NULL THEN 'missing'
        WHEN NOT is_point THEN 'not_point'
        WHEN NOT (isfinite(x) AND isfinite(y)) THEN 'empty'
        WHEN system NOT IN ('EPSG:4326', 'EPSG:25831') THEN 'unknown_crs'
        WHEN system = 'EPSG:4326' AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 THEN 'ok'
        WHEN system = 'EPSG:25831'
            AND x BETWEEN 200000 AND 800000 AND y BETWEEN 4400000 AND 4800000 THEN 'ok'
        ELSE 'out_of_range'
    END AS status
FROM points
