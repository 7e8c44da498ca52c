-- The demonstration key under the inner and outer pad of HMAC.
SELECT unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_pad,
       unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_pad
FROM (SELECT place, ascii(substr('demo-mask-key', place, 1)) AS byte FROM range(1, 65) AS r(place))
