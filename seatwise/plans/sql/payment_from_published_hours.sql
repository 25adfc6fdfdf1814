-- Both payment sheets, priced on the published hourly files.
-- reads: published_priceable_hours as priceable_hours
-- uses: payment_info
SELECT * FROM payment_info
