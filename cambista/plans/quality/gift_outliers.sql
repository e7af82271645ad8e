-- uses: usable_archive
WITH centred AS (
    SELECT *, median(ln(amount_ars)) OVER (PARTITION BY campaign_id, donor_type) AS centre
    FROM usable_archive
), scaled AS (
    SELECT *, median(abs(ln(amount_ars) - centre)) OVER peers AS spread, count(*) OVER peers AS n
    FROM centred
    WINDOW peers AS (PARTITION BY campaign_id, donor_type)
)
SELECT record_id, campaign_id, donor_type, amount_ars, exp(centre) AS typical_ars,
       0.6745::DOUBLE * (ln(amount_ars) - centre) / spread AS score
FROM scaled
WHERE n >= 20 AND spread > 0 AND abs(score) > 3.5
