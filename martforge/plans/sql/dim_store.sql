SELECT store_id, store_address, store_type, store_phone FROM dim_store
