SELECT store_id, store_name FROM master_stores
