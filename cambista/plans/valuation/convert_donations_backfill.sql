-- uses: unfiltered_output
SELECT * FROM unfiltered_output WHERE amount_ars > 0 AND blue > 0
