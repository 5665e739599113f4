with c as ({coherence})
select market_id, minute, deviation, abs(deviation) as abs_deviation from c where is_incoherent
