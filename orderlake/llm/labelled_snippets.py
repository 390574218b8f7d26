"""A small labelled table from which the tagger of personal data learns.

All names, numbers, addresses and secrets are made up. ``[kind|text]`` marks a
span; everything else is ordinary text.
"""

SNIPPETS = """
please write to [email|jo.doe@example.com] before noon
contact [email|a_b.42@mail3.example.org], or the desk
my address is [email|sam@site] thanks
mail me: [email|kim.lee77@post.example.net] today
reach [email|info@example.co.uk] for details and prices
call [phone|+1 (555) 010-2233] after six
phone [phone|(555) 010-7788] or come by
dial [phone|555-010-4455] for help
her number is [phone|+44 20 7946 0123] in the office
ring [phone|+49 30 5550 1234] at once
fax [phone|+1 (312) 555-0199] and wait
the host [ip|10.20.30.40] did not answer
from [ip|192.168.0.17] to the server
ping [ip|8.44.12.250] and look
seen at [ip|77.1.203.9] last night
card [card|4111 1111 1111 1111] was charged
paid with [card|5500-0000-0000-0004] on friday
charge [card|4012888888881881] for the order
the card [card|378282246310005] has expired
login with password=[secret|8f3a9c1d77e04b2a] and go
use password=[secret|h4x0rPa55w0rd9] here
set token = "[secret|9ac8172bd0e14f6a8b3c5d7e9f1a2b3c4d5e6f70]" in the file
the api_key = "[secret|5d41402abc4b2a76b9719d911017c592]" is private
secret: [secret|c0ffee1234abcd5678ef90] do not share
token = "[secret|1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae]" was found
password=[secret|b7db7aa4a5fcc78305] in the text
passwd [secret|zx81c64q9w8e7r6t] works
TOKEN = "[secret|4F1E9A7C3B2D6E8F0A1B2C3D4E5F60718293A4B5]" in the file
the TOKEN = "[secret|B81D03FA55C2E7794D6A0C1F2E3B4A5968778695]" was found
API_KEY=[secret|Q7X81C64Q9W8E7R6] is private
password=[secret|PurpleMonkeyTeapot] opens it
login with password=[secret|velvetumbrella] and go
password: [secret|SilentOtterLamp] for the portal
secret="[secret|marbleandthunder]" is set
his password=[secret|GreenWindowSunday] still works
token=[secret|abidingharborlight] for the door
Password: [secret|TallCedarForest] for guests
write to [email|sam at example dot org] today
reach [email|kim at mail dot example dot net] for more
ask [email|lee at site dot com] or wait
send it to [email|mia at home dot example dot org] now
please write to [email|tom at garden dot net] about this
mail [email|eva at post dot example dot com] please
you find me under [email|ben at river dot org] or here
questions go to [email|desk at shop dot com] as always
in 2024 there were 12 items
the secret garden was green and quiet
she kept the secret for years
a password is easy to forget
the token fell on the floor
look at this dot on the map
we met at noon and left at four
she was born on 12.03.1985 in a small town
chapter 7 page 123 line 45
it costs 1,299.00 or 15% less
version 3.11.4 is out since 2023
from 10 to 20 people at 18:30 each day
order 100234 shipped on 2025-06-30 by truck
room 404 on floor 3, 2nd door
about 3.5 million of 7.9 were sold
the ratio 16:9 and 1920x1080 pixels
score 3-2 after 90 minutes
isbn 978-3-16-148410-0 in print
article 12b of law no. 2016/679 applies
5000000 people and 750000 houses
the word password is common and so is token
email was not used and the phone rang
model a320 flew to gate b12
42 is the answer @ home
section 1.2.3 says so
"""
