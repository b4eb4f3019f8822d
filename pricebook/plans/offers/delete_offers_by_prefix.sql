SELECT * FROM legacy_offers WHERE (cspcid LIKE 'TEST_UPSERT_%') IS NOT TRUE
