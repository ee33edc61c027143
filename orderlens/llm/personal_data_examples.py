"""Labelled lines that teach the personal-data tagger. All of them are made up.

``{kind|text}`` marks personal data; everything else is none.
"""

EXAMPLES = """\
Call me on {phone|0171 555 0134} after six.
You can reach the office at {phone|(030) 555-0199} or by mail.
Tel: {phone|555-013-4477}, ask for Ann.
phone {phone|020 5550 1234} fax {phone|020 5550 1235}
My mobile is {phone|0151-5550-1422} now.
Contact {phone|+49 30 5550 123} for details.
Dial {phone|+1 (017) 555-7713} today.
The number {phone|(212) 555-0142} is out of service.
Mobile: {phone|07700 900 123}.
Ring {phone|044/555/01/22} in the morning.
Telephone {phone|555.013.2244} on weekdays.
whatsapp {phone|0044 7700 900456} please
Write to {email|ann.lee@mail.example.com} soon.
mail {email|bob@example.org}, he will answer
Send it to {email|carol [at] example.com} today.
My address is {email|dave (at) mail.example.org}.
contact: {email|erin@localhost} for access
{email|frank.7@mail7.example.com} wrote this.
Ask {email|grace[at]example.net} about it.
The server {ip|192.0.2.17} is down.
Blocked {ip|198.51.100.4} after five tries.
ping {ip|203.0.113.99} from home
His address was {ip|203.0.113.7}:8080 at that time.
login from {ip|192.0.2.200} failed
Card {card|4111 1111 1111 1111} was charged.
Pay with {card|5500-0000-0000-0004} now.
card number {card|4012888888881881} expires soon
visa {card|4111.1111.1111.1111} on file
Use {card|4222 2222 2222 2222} for the test.
Licensed under the Apache License, Version 2.0.
This work is licensed under CC BY-NC 4.0.
GNU General Public License, version 3.
See section 4.2.1 of the manual.
Release 10.4.2 fixes 17 bugs.
It cost 1,299.00 in 2019 and 999.50 in 2021.
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
key = "9a7f3c55e0b14d7788aa01bc34de56f0"
The match ended 3 - 2 after 120 minutes.
On 12.03.2021 at 14:30 they met in room 204.
Order 20210312 holds 48 crates and 12 lids.
Pages 112-118 and 204-210 are missing.
ISBN 978-3-16-148410-0 is out of print.
From 1914 to 1918 and from 1939 to 1945.
About 12 500 people live there, 3 400 of them since 2001.
Take 2 eggs, 250 g flour and 100 ml milk.
The ratio is 16:9 or 4:3.
user@ is not an address and neither is @home
follow @carol and @dave for news
Chapter 7, verses 12-19, line 4.
Invoice 000000000000000000001234 was paid.
Flight 1234 leaves at 06:45 from gate 22.
IP 999.999.999.999 is not valid.
The population grew by 3.5 % to 83 200 000.
x = 3.14159265358979 * 2
1 2 3 4 5 6 7 8 9 10
see RFC 2616 and RFC 7231
Total: 12 items, 4 boxes, 96 kg.
He meets us (at) noon and leaves [at] dusk.
"""
