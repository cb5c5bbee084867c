-- The numeric columns of the training table.
SELECT unnest([
    'monetary_dnn', 'monetary_btyd', 'frequency_dnn', 'frequency_btyd', 'recency', 't', 'time_between',
    'avg_basket_value', 'avg_basket_size', 'cnt_returns', 'has_returned', 'frequency_btyd_clipped',
    'monetary_btyd_clipped', 'target_monetary_clipped', 'target_monetary'
]) AS feature
