-- Every landed response, copies included, with its outcome and, if that is 'ok', its numbers.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM flow_responses
), judged AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(doc, '$.flowSegmentData.currentSpeed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                AND json_type(doc, '$.flowSegmentData.freeFlowSpeed')
                    IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN 'ok'
            ELSE 'no_speeds'
        END AS outcome,
        CASE WHEN outcome = 'ok' THEN json_extract(doc, '$.flowSegmentData') END AS segment
    FROM documents
)
SELECT response_id, location, timestamp, fetched_at, outcome,
    (segment ->> 'currentSpeed')::DOUBLE AS current_speed,
    (segment ->> 'freeFlowSpeed')::DOUBLE AS freeflow_speed,
    CASE
        WHEN NOT json_exists(segment, '$.confidence') THEN 1.0
        WHEN json_type(segment, '$.confidence') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (segment ->> 'confidence')::DOUBLE
    END AS confidence
FROM judged
