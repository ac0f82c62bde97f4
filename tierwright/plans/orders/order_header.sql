SELECT delivery_id, sourceOrderId, orderNumber, orderCurrency, createdDateTime, customerAccount, paymentStatus,
       paymentMethod, orderSubtotalAmount, orderTaxAmount
FROM {{mapped_deliveries}}
