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
)
SELECT file_path, kind, header, header_no, max(col_no) AS col_no,
       bool_and(max(col_no) IS NOT NULL) OVER (PARTITION BY file_path, kind) AS sheet_ok
FROM (SELECT DISTINCT file_path, kind FROM sheet_rows)
JOIN required USING (kind)
LEFT JOIN first_rows USING (file_path, kind, header)
GROUP BY file_path, kind, header, header_no
