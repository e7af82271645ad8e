-- The archived donations with a finite positive amount.
-- uses: archived_donations
SELECT * FROM archived_donations WHERE amount_ars > 0 AND isfinite(amount_ars)
