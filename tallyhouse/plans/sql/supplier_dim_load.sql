SELECT supplier_id, supplier_name FROM master_suppliers
