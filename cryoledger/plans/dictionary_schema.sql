-- Declared dtype (latest entry wins) and Spark type of every dictionary field.
SELECT extract, field, dtype,
       CASE WHEN starts_with(dtype, 'int') THEN 'bigint' WHEN starts_with(dtype, 'float') THEN 'double'
            WHEN starts_with(dtype, 'bool') THEN 'boolean' WHEN starts_with(dtype, 'datetime64') THEN 'timestamp_ntz'
            WHEN dtype IN ('object', 'str', 'category') THEN 'string' END AS spark_type
FROM (SELECT extract, field, arg_max(dtype, entry_no) AS dtype FROM dictionary_entries GROUP BY extract, field)
