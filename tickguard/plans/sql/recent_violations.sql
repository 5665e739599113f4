with c as ({coherence})
select market_id, minute, outcome_sum, deviation from c where is_incoherent
order by minute desc, market_id limit 50
