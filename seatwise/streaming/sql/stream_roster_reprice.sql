-- The payment sheet once all edits have arrived.
-- uses: edited_payment_sheet
SELECT * FROM edited_payment_sheet
