-- Each id's weekly averages over the last 13 weeks and the 39 before, and the trends they give.
SELECT rel_id,
       focus_quarter::DOUBLE / 13 AS focus_recent_average,
       (focus_trx - focus_quarter)::DOUBLE / 39 AS focus_prior_average,
       CASE WHEN focus_quarter = 0 THEN 'Gone'
            WHEN 300 * focus_quarter >= 103 * (focus_trx - focus_quarter) THEN 'Growing'
            WHEN 300 * focus_quarter <= 97 * (focus_trx - focus_quarter) THEN 'Declining'
            ELSE 'Flat' END AS focus_trend,
       market_quarter::DOUBLE / 13 AS market_recent_average,
       (market_trx - market_quarter)::DOUBLE / 39 AS market_prior_average,
       CASE WHEN market_quarter = 0 THEN 'Gone'
            WHEN 300 * market_quarter >= 103 * (market_trx - market_quarter) THEN 'Growing'
            WHEN 300 * market_quarter <= 97 * (market_trx - market_quarter) THEN 'Declining'
            ELSE 'Flat' END AS market_trend
FROM ${yearly_volumes}
