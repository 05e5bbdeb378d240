-- The peer list in the form in which names are matched.
SELECT upper(trim(manufacturer_name, ' ')) FROM peer_manufacturers WHERE trim(manufacturer_name, ' ') <> ''
