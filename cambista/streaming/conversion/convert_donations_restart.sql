-- Stops and restarts must leave no trace.
-- uses: converted_messages
SELECT * FROM converted_messages
