-- Train before 2018-05-01 by purchase date, test from then on.
SELECT order_id, CASE WHEN date_key < DATE '2018-05-01' THEN 'train' ELSE 'test' END AS split FROM base_features
