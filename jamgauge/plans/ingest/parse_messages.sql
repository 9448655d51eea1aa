SELECT message_id,
    doc ->> 'location' AS location,
    CASE WHEN json_type(doc, '$.vehicles') IN ('UBIGINT', 'BIGINT')
        THEN try_cast(doc ->> 'vehicles' AS INT) END AS vehicles,
    CASE WHEN json_type(doc, '$.current_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN (doc ->> 'current_speed')::DOUBLE END AS current_speed,
    CASE WHEN json_type(doc, '$.freeflow_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN (doc ->> 'freeflow_speed')::DOUBLE END AS freeflow_speed,
    CASE WHEN json_type(doc, '$.ratio') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN (doc ->> 'ratio')::DOUBLE END AS ratio,
    CASE WHEN json_type(doc, '$.confidence') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN (doc ->> 'confidence')::DOUBLE END AS confidence,
    doc ->> 'timestamp' AS timestamp
FROM {{message_documents}}
