SELECT cid AS id, title, description, type, rating FROM fw_ok
