-- The built-in brand dictionary, one row per alias. An entry's first alias is its label.
SELECT entry_no, aliases[1] AS brand, unnest(aliases) AS alias_text
FROM (VALUES
    (1, ['联想', 'lenovo']),
    (2, ['戴尔', 'dell']),
    (3, ['华硕', 'asus']),
    (4, ['惠普', 'hp']),
    (5, ['小米']),
    (6, ['宏碁', 'acer']),
    (7, ['苹果', 'apple', 'macbook']),
    (8, ['华为', 'huawei']),
    (9, ['三星', 'samsung']),
    (10, ['神舟', 'hasee'])
) AS entries(entry_no, aliases)
