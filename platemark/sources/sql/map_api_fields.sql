SELECT record_id, coalesce(camis, '') AS restaurant_id, coalesce(dba, 'Unknown') AS name,
       coalesce(boro, 'Unknown') AS borough, coalesce(zipcode, '') AS zipcode,
       coalesce(cuisine_description, 'General') AS category,
       coalesce(inspection_date, '2023-01-01T00:00:00.000') AS inspection_date,
       coalesce(score, '') AS score, coalesce(grade, '') AS grade,
       coalesce(violation_description, 'None') AS violation_description,
       coalesce(critical_flag, 'Not Applicable') AS critical_flag
FROM api_records
