-- Fact rows as written: pairs with every NOT NULL column present.
SELECT * FROM songplay_pairs
WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL
  AND session_id IS NOT NULL AND location IS NOT NULL AND user_agent IS NOT NULL
