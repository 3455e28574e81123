SELECT DISTINCT *,
    coalesce(credits_per_hour::HUGEINT * greatest(epoch_us(end_time) - epoch_us(start_time), 0), 0)
        AS credit_microseconds
FROM query_history
