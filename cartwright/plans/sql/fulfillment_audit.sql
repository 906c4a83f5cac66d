-- Orders per payment and fulfilment status pair, flagging pairs that break "fulfilled exactly when paid".
SELECT financial_status, fulfillment_status, CAST(count(*) AS BIGINT) AS orders,
       coalesce((financial_status = 'paid' AND fulfillment_status = 'fulfilled')
                OR (financial_status <> 'paid' AND fulfillment_status = 'unfulfilled'), false) AS consistent
FROM shop_orders
GROUP BY financial_status, fulfillment_status
