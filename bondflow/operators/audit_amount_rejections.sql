-- Issue rows whose post failed on the currency amount.
SELECT pos, isin, issue_size, bookrunners, bkr_parts, comanagers, cmgr_parts FROM issues
WHERE isin IN (SELECT isin FROM post_log WHERE contains(post_note, 'CurrencyAmount'))
