-- From address_numbers: address_subnets(ip, ip_hex, subnet), the /24 or /64 of each address.
address_subnets AS (
    SELECT
        ip,
        ip_hex,
        if(
            ip_version = 4,
            concat_ws('.', ('0x' || ip_hex[1:2])::INT, ('0x' || ip_hex[3:4])::INT,
                ('0x' || ip_hex[5:6])::INT, '0/24'),
            concat_ws(':', ip_hex[1:4], ip_hex[5:8], ip_hex[9:12], ip_hex[13:16], ':/64')
        ) AS subnet
    FROM address_numbers
)
