WITH digits AS (
    SELECT item_no, barcode,
           if(regexp_full_match(barcode, '[0-9]{13}'), string_split(barcode, ''), NULL)::INTEGER[] AS d
    FROM current_catalogue
)
SELECT item_no, barcode,
       ((1000 - (d[1] + d[3] + d[5] + d[7] + d[9] + d[11]) - 3 * (d[2] + d[4] + d[6] + d[8] + d[10] + d[12])) % 10)
           AS expected_digit,
       CASE WHEN barcode IS NULL THEN 'missing' WHEN d IS NULL THEN 'bad_format'
            WHEN d[13] <> expected_digit THEN 'bad_check_digit' ELSE 'valid' END AS verdict
FROM digits
