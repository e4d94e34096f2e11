-- The change from the year before, as an expression in which one missing side counts as zero.
CASE WHEN resistance_avg IS NOT NULL OR previous_avg IS NOT NULL
    THEN coalesce(resistance_avg, 0) - coalesce(previous_avg, 0)
END
