-- Every message with its JSON object, or null if the value isn't one.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END
    AS doc
FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
