-- Each id's 52-week volumes, share and volume in the data week.
SELECT rel_id, focus_trx::DOUBLE AS focus_trx, market_trx::DOUBLE AS market_trx,
       focus_trx::DOUBLE / nullif(market_trx, 0) AS share,
       focus_trx_this_week::DOUBLE AS focus_trx_this_week
FROM ${yearly_volumes}
