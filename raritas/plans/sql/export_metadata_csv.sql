-- A CSV round trip returns the table unchanged.
SELECT * FROM card_metadata
