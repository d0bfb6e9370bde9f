-- uses: decode_messages
SELECT DISTINCT d.*, make_timestamp(epoch_us(published_at)) AS published_at
FROM decode_messages d JOIN queue_messages USING (message_id)
