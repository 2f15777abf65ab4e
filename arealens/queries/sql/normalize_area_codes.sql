-- Five-digit join keys, without and with lost leading zeros put back.
SELECT
    row_id,
    district_id,
    zcta5ce,
    nullif(regexp_extract(zcta5ce, '[0-9]{5}'), '') AS code,
    CASE
        WHEN regexp_full_match(zcta5ce, ' *[0-9]{1,4} *') THEN lpad(trim(zcta5ce, ' '), 5, '0')
        ELSE code
    END AS padded_code
FROM areas
