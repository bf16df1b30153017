-- uses: blanked_rows
SELECT restaurant_id, nullif(trim(lower(name), ' '), '') AS name,
       nullif(replace(zipcode, '.0', ''), '00000') AS zipcode
FROM blanked_rows
