-- CRM records loaded strictly after 2025-06-01 00:00 UTC.
SELECT * FROM migrated_account WHERE loaded_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
