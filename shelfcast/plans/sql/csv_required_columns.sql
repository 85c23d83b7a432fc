SELECT * FROM (VALUES
    ('item_master', 1, 'Item Code', 'code'),
    ('item_master', 2, 'Item Name', 'text'),
    ('item_master', 3, 'Category Code', 'code'),
    ('item_master', 4, 'Category Name', 'text'),
    ('transactions', 1, 'Date', 'day'),
    ('transactions', 2, 'Time', 'text'),
    ('transactions', 3, 'Item Code', 'code'),
    ('transactions', 4, 'Quantity Sold (kilo)', 'number'),
    ('transactions', 5, 'Unit Selling Price (RMB/kg)', 'number'),
    ('transactions', 6, 'Sale or Return', 'text'),
    ('transactions', 7, 'Discount (Yes/No)', 'text'),
    ('wholesale', 1, 'Date', 'day'),
    ('wholesale', 2, 'Item Code', 'code'),
    ('wholesale', 3, 'Wholesale Price (RMB/kg)', 'number'),
    ('loss_rate', 1, 'Item Code', 'code'),
    ('loss_rate', 2, 'Item Name', 'text'),
    ('loss_rate', 3, 'Loss Rate (%)', 'number')
) AS required(source_name, place, header, kind)
