"""Synthetic CSV feeds for a small shop that pass all data quality checks."""

PROFILES_CSV = "customer_id,full_name,email,status,updated_at\n1,Ada Byron,ada@shop.example,active,2025-01-01 00:00:00"
FEEDS = {
    "raw_customers": (
        "customer_id,first_name,last_name,email,created_at,status\n"
        "1,Ada,Byron,ada@shop.example,2025-01-01 00:00:00,active\n"
        "2,Bo,O'Neil,bo@shop.example,2025-01-02 00:00:00,inactive"
    ),
    "raw_orders": (
        "order_id,customer_id,product_id,amount_cents,status,ordered_at\n"
        "1,1,1,1999,completed,2025-01-03T00:00:00Z\n"
        "2,1,1,150,cancelled,2025-01-05T00:00:00Z"
    ),
    "raw_products": "product_id,product_name,category,price_cents,is_active\n1,Kite,Toys,1999,true",
    "raw_products2": "product_id,product_name,category,price,is_active,is_dollar\n1,Kite,Toys,1999,true,false",
    "raw_customer_profile_history": PROFILES_CSV,
    "raw_customer_snapshot": PROFILES_CSV,
}
