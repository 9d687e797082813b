SELECT receiptId, productId, quantity FROM detailreceipt
