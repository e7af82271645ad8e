-- uses: quote_fields, raw_messages
SELECT message_id, readable,
       CASE WHEN readable THEN struct_pack(
           "timestamp",
           provider,
           rates := CASE WHEN json_type(object, '$.rates') = 'OBJECT'
                         THEN struct_pack(blue, mep) END
       ) END AS payload
FROM quote_fields JOIN raw_messages USING (message_id)
WHERE topic = 'raw_currency'
