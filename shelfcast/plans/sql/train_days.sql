SELECT * FROM split_rows WHERE split_name = 'train'
