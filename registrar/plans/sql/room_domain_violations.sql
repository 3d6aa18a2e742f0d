SELECT room_id::BIGINT AS room_id, 'room_id' AS column_name, room_id::VARCHAR AS value FROM rooms WHERE room_id NOT BETWEEN -32768 AND 32767
UNION ALL SELECT room_id::BIGINT, 'school_id', school_id::VARCHAR FROM rooms WHERE school_id NOT BETWEEN -32768 AND 32767
UNION ALL SELECT room_id::BIGINT, 'floor', floor::VARCHAR FROM rooms WHERE floor NOT BETWEEN -32768 AND 32767
UNION ALL SELECT room_id::BIGINT, 'door_number', door_number::VARCHAR FROM rooms WHERE door_number NOT BETWEEN -32768 AND 32767
UNION ALL SELECT room_id::BIGINT, 'type', type FROM rooms WHERE length(rtrim(type, ' ')) > 30
