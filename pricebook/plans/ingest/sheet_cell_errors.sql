WITH required AS (
    SELECT kind, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS header_no
    FROM (VALUES
        ('price', ['Item', 'UPC', 'Item Description', 'Size (mL)', 'Refund Dep', 'Wholesale Base Price',
                   'Product Hierarchy', 'Manufacturer Name', 'Sweetness', 'Alcohol Content (%)', 'Units/Case']),
        ('offer', ['WPP Start Date', 'WPP End Date', 'Item No.', 'Wholesale Base Price', 'WPP Savings'])
    ) AS layouts(kind, headers)
), first_rows AS (
    SELECT file_path, kind, unnest(cells) AS header, generate_subscripts(cells, 1)::INT AS col_no
    FROM sheet_rows
    WHERE row_no = 1
), bound AS (
    SELECT file_path, kind, header, max(col_no) AS col_no
    FROM required JOIN first_rows USING (kind, header)
    GROUP BY file_path, kind, header
    QUALIFY count(*) OVER (PARTITION BY file_path, kind) = if(kind = 'price', 11, 5)
), data_cells AS (
    SELECT file_path, row_no, header, cells[col_no] AS cell_value
    FROM sheet_rows JOIN bound USING (file_path, kind)
    WHERE row_no > 1 AND cells[col_no] IS NOT NULL
    QUALIFY bool_or(kind = 'offer' OR header IN ('Item', 'UPC', 'Item Description'))
            OVER (PARTITION BY file_path, row_no)
)
SELECT *,
       CASE WHEN header IN ('Size (mL)', 'Units/Case') THEN
                CASE WHEN NOT regexp_full_match(cell_value, ' *[+-]?[0-9]+ *') THEN 'not_an_integer'
                     WHEN try_cast(cell_value AS INT) IS NULL THEN 'out_of_range' END
            WHEN header IN ('Refund Dep', 'Wholesale Base Price', 'Alcohol Content (%)', 'WPP Savings') THEN
                CASE WHEN NOT regexp_full_match(cell_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     THEN 'not_a_number'
                     WHEN try_cast(trim(cell_value) AS DECIMAL(12, 5)) IS NULL THEN 'out_of_range' END
            WHEN header IN ('WPP Start Date', 'WPP End Date') THEN
                CASE WHEN NOT regexp_full_match(cell_value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                       OR (try_cast(trim(cell_value) AS DATE) >= DATE '0001-01-01') IS NOT TRUE
                     THEN 'not_a_date' END
            WHEN header = 'Item No.' AND length(cell_value) > 32 THEN 'too_long'
       END AS reason
FROM data_cells
WHERE reason IS NOT NULL
