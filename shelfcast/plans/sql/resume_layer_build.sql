SELECT layer, table_name, if(layer = 'feature', 2, 1) AS built_in_run, row_count, product_count FROM build_all_layers
