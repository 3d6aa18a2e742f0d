SELECT room_id::BIGINT AS room_id, school_id::BIGINT AS school_id, floor::BIGINT AS floor,
       door_number::BIGINT AS door_number, type
FROM rooms
