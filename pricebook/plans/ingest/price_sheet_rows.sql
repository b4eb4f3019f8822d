WITH sheets AS (
    SELECT file_path, cells AS headers
    FROM sheet_rows
    WHERE kind = 'price' AND row_no = 1 AND list_has_all(cells, [
        'Item', 'UPC', 'Item Description', 'Size (mL)', 'Refund Dep', 'Wholesale Base Price',
        'Product Hierarchy', 'Manufacturer Name', 'Sweetness', 'Alcohol Content (%)', 'Units/Case'])
), bound AS (
    SELECT file_path, header, max(col_no) AS col_no
    FROM (SELECT file_path, unnest(headers) AS header, generate_subscripts(headers, 1) AS col_no FROM sheets)
    WHERE header IS NOT NULL
    GROUP BY ALL
), readings AS (
    SELECT file_path, row_no, header, cells[col_no] AS text,
           CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS INT) END AS whole,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(text) AS DECIMAL(12, 5)) END AS amount
    FROM sheet_rows JOIN bound USING (file_path)
    WHERE kind = 'price' AND row_no > 1
), sheet AS (
    SELECT file_path, row_no, map(list(header), list(struct_pack(text, whole, amount))) AS cell,
           bool_and(text IS NULL OR CASE
               WHEN header IN ('Size (mL)', 'Units/Case') THEN whole IS NOT NULL
               WHEN header IN ('Refund Dep', 'Wholesale Base Price', 'Alcohol Content (%)') THEN amount IS NOT NULL
               ELSE true END) AS row_ok
    FROM readings
    GROUP BY ALL
), split AS (
    SELECT *, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS padding,
           string_split(regexp_replace(coalesce(cell['Product Hierarchy'].text, ''), padding, '', 'g'), ' - ')
               AS levels,
           try_strptime(regexp_extract(string_split(file_path, '/')[-1], '[0-9]{8}'), '%Y%m%d')::DATE AS price_date
    FROM sheet
)
SELECT file_path, row_no, price_date,
       cell['Item'].text AS cspcid,
       cell['UPC'].text AS pid,
       cell['Item Description'].text AS description,
       cell['Size (mL)'].whole AS size_id,
       cell['Refund Dep'].amount AS deposit,
       cell['Wholesale Base Price'].amount AS wholesale,
       regexp_replace(coalesce(array_to_string(levels[2:], ' - '), ''), padding, '', 'g') AS category,
       regexp_replace(levels[1], padding, '', 'g') AS product_group,
       cell['Manufacturer Name'].text AS supplier,
       cell['Sweetness'].text AS sweetness,
       cell['Alcohol Content (%)'].amount AS alcohol,
       cell['Units/Case'].whole AS multiple,
       'SK' AS province, row_ok
FROM split
WHERE price_date >= DATE '0001-01-01' AND coalesce(cspcid, pid, description) IS NOT NULL
