-- An expression: the elements of data.allDevices in body, null if there is no such array.
CASE WHEN json_type(try_cast(body AS JSON), '$.data.allDevices') = 'ARRAY'
     THEN json_extract(try_cast(body AS JSON), '$.data.allDevices[*]') END
