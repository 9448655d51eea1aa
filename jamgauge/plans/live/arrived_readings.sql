-- The classified messages with their time of arrival.
SELECT readings.*, arrived_at
FROM {{classified_readings}} AS readings JOIN topic_messages USING (message_id)
