SELECT * FROM (${backfill_all_indicators}) WHERE ends_with(indicator, '_by_tract')
