SELECT brand FROM brand_aliases UNION SELECT '其他'
