WITH fields (document, path) AS (VALUES
    ('request', 'body.xapplication'), ('request', 'body.creationUser'),
    ('response', 'body.holder.name'), ('response', 'body.holder.surname'),
    ('response', 'body.status'), ('response', 'booking.hotel.currency'),
    ('response', 'booking.totalSellingRate'), ('rate_response', 'hotel.paymentDataRequired'),
    ('rate_response', 'hotel.rooms.rates.paymentType'),
    ('rate_response', 'hotel.rooms.rates.roomPrice')
), texts AS (
    SELECT document, content, TRY_CAST(content AS JSON) AS parsed
    FROM (SELECT request, response, rate_response FROM booking_log)
    UNPIVOT INCLUDE NULLS (content FOR document IN (request, response, rate_response))
)
SELECT f.document, path,
    count(t.document) - count(content) AS null_documents,
    count(content) - count(parsed) AS malformed,
    count(parsed) - count(parsed ->> ('$.' || path)) AS absent,
    count(parsed ->> ('$.' || path)) AS present
FROM fields f LEFT JOIN texts t ON t.document = f.document
GROUP BY ALL
